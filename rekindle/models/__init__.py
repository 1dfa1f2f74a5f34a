"""Models trained on campaign data: conversion, unsubscribe risk, calibration and seasonality."""
