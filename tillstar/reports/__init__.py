"""Standard star schema reports that supply the dashboard metrics."""
