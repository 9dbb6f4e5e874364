"""Test data builders and brute-force reference jobs. All reports and rows here are synthetic."""
