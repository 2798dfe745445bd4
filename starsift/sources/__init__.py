"""Data sources and sinks: input tables, warehouse tables and the shared scratch folder."""
