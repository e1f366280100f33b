"""Query patterns shared across jobs, designed to stay balanced under heavy key skew."""
