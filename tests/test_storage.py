"""Tasks use the session's storage configuration. All credentials and hosts are fake."""

import pyarrow as pa
import pytest
from pyarrow import fs

from reelmarket.sources.storage import Storage

S3_SETTINGS = {
    "fs.s3a.access.key": "shared-id",
    "fs.s3a.secret.key": "shared-secret",
    "fs.s3a.endpoint.region": "eu-west-1",
    "fs.s3a.bucket.raw.data.access.key": "own-id",
    "fs.s3a.bucket.raw.data.endpoint": "objects.invalid:9000",
    "fs.s3a.bucket.raw.data.connection.ssl.enabled": "false",
}


def test_tasks_use_session_s3_config_with_bucket_overrides(spark):
    session = spark.newSession()
    for key, value in S3_SETTINGS.items():
        session.conf.set(key, value)
    storage = Storage.of(session)

    def resolve_s3_options(batches):
        for uri in ("s3a://raw.data/in%20box/a.csv", "s3://other/b.csv"):
            filesystem, path = storage.locate(uri)
            (options,) = filesystem.__reduce__()[1]
            names = (
                "access_key",
                "secret_key",
                "region",
                "scheme",
                "endpoint_override",
            )
            yield pa.record_batch(
                {"found": [[path, *(options[name] for name in names)]]}
            )

    rows = (
        session.range(0, 1, 1, 1)
        .mapInArrow(resolve_s3_options, "found array<string>")
        .collect()
    )
    shared_options = ["shared-secret", "eu-west-1"]
    assert [row.found for row in rows] == [
        [
            "raw.data/in box/a.csv",
            "own-id",
            *shared_options,
            "http",
            "objects.invalid:9000",
        ],
        ["other/b.csv", "shared-id", *shared_options, "https", ""],
    ]


@pytest.mark.parametrize(
    ("store", "host", "port"),
    [("hdfs://Pool", "hdfs://Pool", 0), ("hdfs://node:9000", "hdfs://node", 9000)],
)
def test_hdfs_uses_session_nameservices(monkeypatch, store, host, port):
    monkeypatch.setattr(
        fs, "HadoopFileSystem", lambda *address, extra_conf: (address, extra_conf)
    )
    settings = {"dfs.nameservices": "Pool"}
    assert Storage(settings).locate(f"{store}/a.csv") == (
        ((host, port), settings),
        "/a.csv",
    )


def test_azure_account_key_overrides_default_key():
    host = "movies.dfs.core.windows.net"
    storage = Storage(
        {"fs.azure.account.key": "b3RoZXI=", f"fs.azure.account.key.{host}": "b3du"}
    )
    filesystem, path = storage.locate(f"abfss://raw@{host}/a.csv")
    assert (
        filesystem.equals(fs.AzureFileSystem("movies", account_key="b3du"))
        and path == "raw/a.csv"
    )
