import pandas as pd
import pytest


@pytest.fixture(scope="session")
def document_table(tables) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/documents.parquet")
