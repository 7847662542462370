"""Data quality and KPI audit reports covering received, dropped and double-counted records."""
