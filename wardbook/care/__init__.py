"""Care analytics: scheduling, patient histories, identity resolution and the KPI scorecard."""
