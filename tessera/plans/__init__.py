"""Domain plans: the taxi marts, dashboards, run ledger, app relationships and
the export job, each composed from the generic operators."""
