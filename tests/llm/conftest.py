from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"
