"""Data sources and sinks: landed files, bank tables, the warehouse and report exports."""
