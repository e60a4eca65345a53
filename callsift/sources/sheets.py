"""Read report sheets saved by earlier runs, treating placeholder text as missing values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import strip
from callsift.sources.tables import read_table

ROW_KEY = ("sheet_id", "row_no")

# Placeholder strings that reports use for missing values.
PLACEHOLDERS = (
    "Nome não encontrado",
    "Nome do journal não encontrado",
    "Revista não encontrada",
    "Título não encontrado",
    "Link não encontrado",
    "Data não encontrada",
    "Prazo não claramente definido",
    "Prazo não encontrado na descrição inicial",
    "Não há prazo de submissão",
    "Não há prazo de submissão claramente definido",
    "Resumo não encontrado",
    "Resumo não disponível",
    "Erro ao acessar o link",
    "No type",
    "No title",
    "No link",
    "No summary",
    "No deadline",
)


def cell_value(cell: str) -> Column:
    """Return the stripped cell value, or null if it is empty or exactly matches a placeholder."""
    return F.when(~strip(cell).isin("", *PLACEHOLDERS), strip(cell)).alias(cell)


def read_sheet_values(spark: SparkSession, data_dir: str, *cells: str) -> DataFrame:
    """Read `sheet_id`, `row_no` and the cleaned values of the given cells. Duplicate rows are preserved."""
    return read_table(spark, data_dir, "sheet_rows").select(
        *ROW_KEY, *map(cell_value, cells)
    )


def count_values(spark: SparkSession, data_dir: str, cell: str) -> DataFrame:
    """Count the distinct sheet rows (`n_rows`) for each non-null value of a cell."""
    distinct_df = (
        read_sheet_values(spark, data_dir, cell).where(F.isnotnull(cell)).distinct()
    )
    return distinct_df.groupBy(cell).agg(F.count("*").alias("n_rows"))
