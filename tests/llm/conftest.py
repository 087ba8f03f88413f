import pytest


@pytest.fixture
def dataset(tmp_path):
    """Provide a function that writes DataFrames as Parquet tables and returns the dataset path."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "dataset" / f"{name}.parquet"))
        return str(tmp_path / "dataset")

    return write_tables
