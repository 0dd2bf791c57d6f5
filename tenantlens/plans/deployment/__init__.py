"""Install and upgrade the monitoring solution across many workspaces at once."""
