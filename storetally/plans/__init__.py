"""End-to-end batch jobs. Each runs a single set of Spark plans across all its brands and dates, and is safe to rerun."""
