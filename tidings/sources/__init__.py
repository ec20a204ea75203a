"""Reading landing data and zones, and writing zones and exports."""
