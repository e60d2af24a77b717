"""Reports on the warehouse tables: salaries, hiring activity, skills and similar records."""
