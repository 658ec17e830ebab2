"""Reports on prescribers, spending, drugs and vaccines, from silver claims or gold profiles."""
