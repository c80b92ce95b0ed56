"""Reading and writing the warehouse's tables and the landing folder."""
