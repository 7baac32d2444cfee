"""Reader for the search expressions that screeners save as text files, one folder per search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from proofsheet.literature.search import Search
from proofsheet.sources.downloads import file_text, search_name


def read_saved_searches(criteria: DataFrame) -> tuple[list[Search], DataFrame]:
    """Return each search from its valid file with the highest id, and the invalid files with their ``problem``.

    The files are handwritten and become part of a query plan, so they are collected to the driver.
    """
    files = criteria.filter(col("kind") == "search_expression")
    searches, errors = {}, []
    for file_id, name, expression in sorted(
        files.select("file_id", search_name(), file_text()).collect()
    ):
        try:
            if expression is None:
                raise ValueError("not valid UTF-8")
            searches[name] = Search(name, expression)
        except ValueError as error:
            errors.append((file_id, str(error)))
    errors_df = criteria.sparkSession.createDataFrame(
        errors, "file_id bigint, problem string"
    )
    return list(searches.values()), files.join(errors_df, "file_id")
