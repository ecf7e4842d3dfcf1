"""Writers: validated zones, the warehouse fact table, JDBC and CSV reports."""
