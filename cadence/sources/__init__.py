"""Reading the warehouse tables and the landing table; writing exports and rejects."""
