"""Row-level expressions. All use Spark SQL built-ins to avoid Python UDF overhead."""
