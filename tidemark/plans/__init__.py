"""Jobs: functions of (spark, tables_root) that read the landed tables and run one task end to end."""
