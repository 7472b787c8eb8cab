"""Output sinks: warehouse tables and the serving database."""
