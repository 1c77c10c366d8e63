"""Reading inputs and writing tables and exports."""
