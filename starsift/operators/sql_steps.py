"""Run user-supplied SQL as steps in a DataFrame pipeline."""

import re

from pyspark.sql import DataFrame

INPUT_TABLE = "input_rows"

# Match trailing semicolons. Quoted text and comments are captured first so that they are left unchanged.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_CLOSING_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?=(?>[\s;]|{_COMMENT})*\Z)", re.DOTALL
)


def apply_sql(
    df: DataFrame, *statements: str, table_name: str = INPUT_TABLE
) -> DataFrame:
    """Run Spark SQL queries in sequence, exposing the previous result to each as ``table_name``.

    The name is a CTE scoped to one statement, so it neither affects session views nor collides
    across threads. All steps form a single query plan, which Spark optimises as a whole.
    """
    if not table_name.isidentifier():
        raise ValueError(f"not a table name: {table_name!r}")
    for statement in statements:
        query = (
            _CLOSING_SEMICOLON.sub(r"\1", statement)
            .replace("{", "{{")
            .replace("}", "}}")
        )
        scoped_query = f"WITH `{table_name}` AS (SELECT * FROM {{rows}}) SELECT * FROM (\n{query}\n)"
        df = df.sparkSession.sql(scoped_query, rows=df)
    return df
