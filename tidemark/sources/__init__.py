"""Reading the shop's tables and laying out files (landing, bronze, silver, gold)."""
