"""Dashboard telemetry delivery: one HTTP POST per payload row.

Posting runs on the executors with one HTTP session per partition.  Values
are absolute counts, so a payload sent twice (a retried task or a replayed
micro-batch) does no harm.  ``send`` can be injected to deliver elsewhere;
with no URL and no sender, payloads are appended to an outbox folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def telemetry_url(base_url: str, token: str) -> str:
    """The device telemetry endpoint ``<base>/api/v1/<token>/telemetry``."""
    return f"{base_url.rstrip('/')}/api/v1/{token}/telemetry"


class _Connection:
    """One keep-alive HTTP(S) connection to the telemetry host, opened lazily."""

    def __init__(self, url: str, timeout: float):
        from urllib.parse import urlsplit
        parts = urlsplit(url)
        self.https = parts.scheme == "https"
        self.host = parts.netloc
        self.path = parts.path + (f"?{parts.query}" if parts.query else "")
        self.timeout = timeout
        self.conn = None

    def post(self, payload: str) -> None:
        import http.client
        if self.conn is None:
            cls = http.client.HTTPSConnection if self.https else http.client.HTTPConnection
            self.conn = cls(self.host, timeout=self.timeout)
        self.conn.request("POST", self.path, body=payload.encode("utf-8"),
                          headers={"Content-Type": "application/json"})
        response = self.conn.getresponse()
        response.read()
        if response.status >= 400:
            raise RuntimeError(f"telemetry post failed with HTTP {response.status}")

    def close(self) -> None:
        if self.conn is not None:
            self.conn.close()


def post_payloads(payloads: DataFrame, url: str | None = None,
                  send: Callable[[str, str], None] | None = None,
                  outbox: str | None = None, timeout: float = 10.0, column: str = "payload",
                  outbox_mode: str = "append") -> None:
    """Deliver each row's ``payload`` JSON text.

    ``send(url, payload)`` runs on the executors; by default each partition
    posts over one keep-alive HTTP connection, with a timeout, and fails the
    task on an error status so that Spark retries it.  Without ``url`` and ``send``, rows go to ``outbox``
    (``outbox_mode="overwrite"`` for a per-batch folder that a replay rewrites).
    """
    if url is None and send is None:
        if outbox is None:
            raise ValueError("give a telemetry url, a send function or an outbox folder")
        payloads.write.mode(outbox_mode).parquet(outbox)
        return
    def post_partition(rows):
        connection = None if send is not None else _Connection(url, timeout)
        try:
            for row in rows:
                text = row[column]
                if text is None:
                    continue
                if send is not None:
                    send(url, text)
                else:
                    connection.post(text)
        finally:
            if connection is not None:
                connection.close()

    payloads.select(column).foreachPartition(post_partition)
