from random import Random

import pytest


@pytest.fixture
def random() -> Random:
    return Random(11)
