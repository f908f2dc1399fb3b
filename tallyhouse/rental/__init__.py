"""Reports, change feed processing and periodic jobs for a film rental chain."""
