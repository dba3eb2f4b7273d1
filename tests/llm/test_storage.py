from uuid import uuid4

import pytest

from dialtally.llm import queries
from dialtally.llm.storage import locate, publishing


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a schemeless path, absent locally, that the default file system maps into ``tmp_path``."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_name = f"m{uuid4().hex}"
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_name}.link./{mount_name}", tmp_path.as_uri()
    )
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_name}.linkFallback", "file:///")
    hadoop_conf.set("fs.defaultFS", f"viewfs://{mount_name}/")
    yield f"/{mount_name}/output"
    hadoop_conf.set("fs.defaultFS", original_fs)


@pytest.mark.parametrize(
    ("query", "written"),
    [
        (queries.token_file_round_trip, ["*.tokens", "manifest/*.parquet"]),
        (queries.warc_round_trip, ["*.warc.gz"]),
    ],
)
def test_writes_to_default_file_system(
    spark, data_dir, tmp_path, mounted, query, written
):
    assert query(spark, (data_dir / "sf0.001").as_uri(), mounted).count() > 0
    assert all(any((tmp_path / "output").glob(pattern)) for pattern in written)


def test_publishing_is_atomic_and_idempotent(tmp_path):
    def read_visible_files():
        return {path.name: path.read_bytes() for path in tmp_path.glob("[!.]*")}

    with pytest.raises(InterruptedError), publishing(str(tmp_path), "part") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert read_visible_files() == {}
    for _ in range(2):
        with publishing(f"file:{tmp_path}", "part") as stream:
            stream.write(b"whole")
    assert read_visible_files() == {"part": b"whole"}


@pytest.mark.parametrize("path", ["/a b/c", "file:/a b/c", "file:///a b/c"])
def test_locate_resolves_local_paths_and_file_uris(path):
    assert locate(path)[1] == "/a b/c"
