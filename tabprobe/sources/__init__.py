"""Sources and sinks: delimited uploads held as text, data dictionaries, the profile
report, chart outputs and versioned result tables."""
