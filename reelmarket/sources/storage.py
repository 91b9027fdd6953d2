"""Arrow file systems for Python tasks, configured from the same Hadoop settings as Spark's readers.

HDFS client settings are passed through unchanged. S3 and Azure credentials and endpoints are mapped
to Arrow options. Unset options and all other stores fall back to Arrow's defaults, such as the
instance role.
"""

import re
from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from reelmarket.sources import filesystem

SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?"

# Hadoop settings under fs.s3a and fs.azure, mapped to their Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SSL_ENABLED_KEY = "connection.ssl.enabled"
_AZURE_OPTIONS = {"account.key": "account_key", "sas.fixed.token": "sas_token"}

_HADOOP_SETTINGS_PATTERN = "|".join(
    [
        r"\Adfs\.",
        r"\Afs\.viewfs\.mounttable\.",
        rf"\Afs\.s3a\.(bucket\..+\.)?({'|'.join([*_S3_OPTIONS, _S3_SSL_ENABLED_KEY])})\z",
        rf"\Afs\.azure\.({'|'.join(_AZURE_OPTIONS)})",
    ]
)


class Storage:
    """File system resolver built on the driver and sent to tasks, which connect once per store."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = dict(settings)
        self._connections: dict[str, tuple[fs.FileSystem, str]] = {}

    @classmethod
    def of(cls, spark: SparkSession) -> "Storage":
        """Create a ``Storage`` from the session's current Hadoop settings."""
        return cls(filesystem.get_hadoop_settings(spark, _HADOOP_SETTINGS_PATTERN))

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and path for a percent-encoded Hadoop URI."""
        base_uri, path = re.fullmatch(f"({SCHEME_AND_HOST})(.*)", uri).groups()
        if base_uri not in self._connections:
            self._connections[base_uri] = self._connect(base_uri)
        arrow_fs, root = self._connections[base_uri]
        return arrow_fs, root.rstrip("/") + unquote(path)

    def _connect(self, base_uri: str) -> tuple[fs.FileSystem, str]:
        url = urlsplit(base_uri)
        if url.scheme in ("s3", "s3a", "s3n"):
            return self._bucket(url.netloc), url.netloc
        if url.scheme in ("hdfs", "viewfs"):
            host = base_uri.removesuffix(f":{url.port}") if url.netloc else "default"
            return (
                fs.HadoopFileSystem(host, url.port or 0, extra_conf=self._settings),
                "",
            )
        if url.scheme in ("abfs", "abfss"):
            options = self._options(
                _AZURE_OPTIONS, "fs.azure.{}", f"fs.azure.{{}}.{url.hostname}"
            )
            if options:
                return (
                    fs.AzureFileSystem(url.hostname.split(".")[0], **options),
                    url.username,
                )
        return fs.FileSystem.from_uri(base_uri + "/")

    def _bucket(self, name: str) -> fs.FileSystem:
        option_names = _S3_OPTIONS | {_S3_SSL_ENABLED_KEY: "encrypted"}
        options = self._options(option_names, "fs.s3a.{}", f"fs.s3a.bucket.{name}.{{}}")
        scheme = "http" if options.pop("encrypted", "").lower() == "false" else "https"
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = fs.resolve_s3_region(name)
        return fs.S3FileSystem(scheme=scheme, **options)

    def _options(
        self, option_names: Mapping[str, str], global_template: str, store_template: str
    ) -> dict[str, str]:
        """Map configured settings to Arrow options. Per-store settings override global ones."""
        return {
            option: value
            for template in (global_template, store_template)
            for setting, option in option_names.items()
            if (value := self._settings.get(template.format(setting)))
        }
