import re

import pytest
from pyspark import cloudpickle
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def jvm_only(monkeypatch):
    """Fail the test if any step, staged or final, uses a Python UDF."""
    monkeypatch.setattr(
        UserDefinedFunction, "__call__", lambda *_: pytest.fail("left the JVM")
    )


@pytest.fixture(scope="module", autouse=True)
def self_contained_tasks():
    """Fail any test whose UDFs would need the library installed on the executors."""
    original_call = UserDefinedFunction.__call__

    def checked_call(udf, *args, **kwargs):
        assert not re.findall(rb"tastekin\.(?!llm)\w+", cloudpickle.dumps(udf.func))
        return original_call(udf, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(UserDefinedFunction, "__call__", checked_call)
        yield
