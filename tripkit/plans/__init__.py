"""Jobs that read a folder of trip tables and return one result DataFrame."""
