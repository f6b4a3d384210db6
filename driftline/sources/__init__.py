"""Readers that turn raw files, message tables and exports into typed
DataFrames, and the sinks that write results back out."""
