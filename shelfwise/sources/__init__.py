"""Reading raw tables, landing delivered files, and the warehouse folder."""
