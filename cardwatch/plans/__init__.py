"""Plans: the fraud rules, the warehouse tables and the nightly job."""
