"""Generic DataFrame operators shared by the plans; each takes column names."""
