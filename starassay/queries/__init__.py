"""Entry points for all jobs and analyses: ``(spark, data_dir, options) -> DataFrame``.

``data_dir`` contains the input tables (see ``sources.inputs``). Each module has a matching ``_sql``
module with reference implementations in plain DuckDB SQL; the tests compare their results.
"""
