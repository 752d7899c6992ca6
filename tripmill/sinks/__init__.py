"""Output sinks: date-partitioned file tables, an SQL store and progress journals."""
