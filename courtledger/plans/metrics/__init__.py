"""Monitoring: counters, histograms, dashboard series and alerts."""
