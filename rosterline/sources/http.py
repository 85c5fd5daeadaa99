"""Per-task HTTP client with connection pooling, a response body timeout and per-host rate limiting."""

from __future__ import annotations

import gzip
import math
import ssl
import threading
import time
import zlib
from collections import defaultdict
from collections.abc import Callable
from contextlib import suppress
from email.message import Message
from functools import partial
from http.client import (
    HTTPConnection,
    HTTPException,
    HTTPResponse,
    HTTPSConnection,
    IncompleteRead,
)
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit, urlunsplit
from urllib.request import getproxies, proxy_bypass

_HEADERS = {
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
    "User-Agent": "rosterline",
}
_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10

Connect = Callable[[str, str, float], HTTPConnection]


class Reply(NamedTuple):
    http_status: int | None
    body: str | None
    wait_ms: int | None = None


def tls_context() -> ssl.SSLContext:
    """Create a TLS context with ``http.client``'s defaults. Loading the CA certificates costs more than a request."""
    context = ssl.create_default_context()
    context.set_alpn_protocols(["http/1.1"])
    context.post_handshake_auth = True
    return context


def open_connection(
    scheme: str, host: str, timeout_seconds: float, tls: ssl.SSLContext | None = None
) -> HTTPConnection:
    """Create a connection to ``host``, tunnelled through the proxy configured in the environment, if any."""
    connection_factory = (
        partial(HTTPSConnection, context=tls) if scheme == "https" else HTTPConnection
    )
    proxy = getproxies().get(scheme)
    if not proxy or proxy_bypass(host):
        return connection_factory(host, timeout=timeout_seconds)
    connection = connection_factory(urlsplit(proxy).netloc, timeout=timeout_seconds)
    connection.set_tunnel(host)
    return connection


class Client:
    """Thread-safe client for GET requests that pools connections until it is closed.

    Args:
        body_seconds: timeout for reading the entire response body, measured from the start of the read.
        connect: connection factory taking the scheme, the host and the timeout in seconds. By default all
            connections of a client share one TLS context.
    """

    def __init__(self, body_seconds: float = 60, connect: Connect | None = None):
        self._body_seconds = body_seconds
        self._connect = connect or partial(open_connection, tls=tls_context())
        self._idle: dict[tuple[str, str], list[HTTPConnection]] = defaultdict(list)

    def get(self, url: str, timeout_seconds: float) -> Reply:
        """Fetch ``url``, following redirects. The body is None on an error status or if it cannot be decoded.

        Never returns a truncated body: a stalled read raises ``TimeoutError`` and a short read ``IncompleteRead``.
        """
        start_time = time.monotonic()
        for _ in range(_MAX_REDIRECTS):
            scheme, host, path, query, _ = urlsplit(url)
            if scheme not in ("http", "https"):
                raise ValueError("only http and https URLs are fetched")
            origin = (scheme, host.lower())
            target = urlunsplit(("", "", path or "/", query, ""))
            connection, response = self._ask(origin, target, timeout_seconds)
            wait_ms = millis_since(start_time)
            try:
                content = self._content(response)
            except BaseException:
                connection.close()
                raise
            self._idle[origin].append(connection)
            if response.status not in _REDIRECTS or "Location" not in response.headers:
                body = (
                    _decode_body(content, response.headers)
                    if response.status < 400
                    else None
                )
                return Reply(response.status, body, wait_ms)
            url = urljoin(url, response.headers["Location"])
        raise HTTPException("too many redirects")

    def close(self) -> None:
        for connections in self._idle.values():
            while connections:
                connections.pop().close()

    def _ask(
        self, origin: tuple[str, str], target: str, timeout_seconds: float
    ) -> tuple[HTTPConnection, HTTPResponse]:
        # There may be no idle connection, or the server may have closed it since its last use.
        with suppress(IndexError, ConnectionError):
            return _send_request(self._idle[origin].pop(), target)
        return _send_request(self._connect(*origin, timeout_seconds), target)

    def _content(self, response: HTTPResponse) -> bytes:
        deadline = time.monotonic() + self._body_seconds
        chunks = []
        with response:
            while chunk := response.read1(1 << 16):
                if time.monotonic() > deadline:
                    raise TimeoutError("the body stalled")
                chunks.append(chunk)
        if response.length:
            raise IncompleteRead(b"", response.length)
        return b"".join(chunks)


class RateLimiter:
    """Throttles requests across threads to at most ``calls_per_second`` per host."""

    def __init__(self, calls_per_second: float):
        self._interval = 1 / calls_per_second
        self._next_turn: dict[str | None, float] = {}
        self._lock = threading.Lock()

    def wait(self, url: str) -> None:
        host = urlsplit(url).hostname
        with self._lock:
            now = time.monotonic()
            allowed_at = max(now, self._next_turn.get(host, now))
            self._next_turn[host] = allowed_at + self._interval
        time.sleep(allowed_at - now)


def millis_since(start_time: float) -> int:
    return math.ceil((time.monotonic() - start_time) * 1000)


def _send_request(
    connection: HTTPConnection, target: str
) -> tuple[HTTPConnection, HTTPResponse]:
    try:
        connection.request("GET", target, headers=_HEADERS)
        return connection, connection.getresponse()
    except BaseException:
        connection.close()
        raise


def _decode_body(content: bytes, headers: Message) -> str | None:
    try:
        decompressed = (
            gzip.decompress(content)
            if headers.get("Content-Encoding", "").lower() == "gzip"
            else content
        )
        return decompressed.decode(headers.get_content_charset("utf-8"))
    except (UnicodeError, LookupError, gzip.BadGzipFile, zlib.error, EOFError):
        return None
