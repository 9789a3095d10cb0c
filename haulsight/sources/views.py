"""Spark catalog views that let any SQL client query the library's tables by name."""

import hashlib

from pyspark.sql import SparkSession

_SOURCE = "haulsight.source"
_QUERY = "haulsight.query"


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified name such as ``database.table``."""
    return ".".join(map(quoted, name.split(".")))


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database if missing. Views need no storage, so its location is an empty subfolder of ``folder``."""
    location = f"{folder}/_database".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'")


def define_view(spark: SparkSession, name: str, query: str, source_uri: str) -> None:
    """Create or atomically alter the view, then store hashes of ``source_uri`` and ``query`` in its properties."""
    view = quote_qualified_name(name)
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )
    properties = (
        f"'{_SOURCE}' = '{_digest(source_uri)}', '{_QUERY}' = '{_digest(query)}'"
    )
    spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ({properties})")


def update_view(spark: SparkSession, name: str, query: str, source_uri: str) -> None:
    """Update the view only if it exists, still points to ``source_uri``, and its query has changed."""
    if spark.catalog.tableExists(quote_qualified_name(name)):
        properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {quote_qualified_name(name)}").collect()
        )
        if properties.get(_SOURCE) == _digest(source_uri) and properties.get(
            _QUERY
        ) != _digest(query):
            define_view(spark, name, query, source_uri)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
