"""Output sinks: lakehouse folders, tables and catalog."""
