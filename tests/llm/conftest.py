import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(configured):
    configured(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


@pytest.fixture(scope="session")
def exported(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def read_rows(exported):
    """Return a function that reads selected columns of an exported table as tuples, without Spark."""

    def read(table_name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{exported}/{table_name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read
