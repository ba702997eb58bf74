"""Dashboard tables: leading causes, shares, trends and exports."""
