"""DataFrame operators: table profile, chart statistics, target analysis, versions and messages."""
