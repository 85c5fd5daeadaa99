"""Tests for the HTTP client. No test opens a connection; all sockets, hosts and responses are fake."""

import gzip
import io
import ssl
import time
from http.client import HTTPConnection, HTTPSConnection, IncompleteRead

import pytest

from rosterline.sources.http import Client, RateLimiter, open_connection

URL = "https://service.test/api?results=3"


class SlowStream(io.RawIOBase):
    """Stream that returns its content in small chunks, sleeping before each read."""

    def __init__(self, content, pause):
        self.content = io.BytesIO(content)
        self.pause = pause

    def readable(self):
        return True

    def readinto(self, buffer):
        time.sleep(self.pause)
        return self.content.readinto(memoryview(buffer)[:64])


class FakeSocket:
    """Fake socket, shared by all connections, that serves one response from ``answers`` per request, in order."""

    def __init__(self, *answers, pause=0):
        self.answers = list(answers)
        self.pause = pause
        self.connections = []
        self.requests = []

    def connect(self, scheme, host, timeout_seconds):
        self.connections.append((scheme, host, timeout_seconds))
        connection = HTTPConnection(host)
        connection.sock, connection.auto_open = self, False
        return connection

    def sendall(self, request):
        self.requests.append(request.partition(b" HTTP")[0].decode())

    def makefile(self, mode):
        return io.BufferedReader(SlowStream(self.answers.pop(0), self.pause))

    def close(self):
        pass


def make_http_response(
    content=b"{}", status=200, header="Content-Type: application/json"
):
    return (
        f"HTTP/1.1 {status} Any\r\n{header}\r\nContent-Length: {len(content)}\r\n\r\n".encode()
        + content
    )


@pytest.mark.parametrize(
    ("content", "header", "body"),
    [
        ("é".encode() * 500, "Content-Type: application/json", "é" * 500),
        (b"\xe9", "Content-Type: text/json; charset=latin-1", "é"),
        (b"\xe9", "Content-Type: text/json", None),
        (gzip.compress(b"{}", mtime=0), "Content-Encoding: gzip", "{}"),
        (gzip.compress(b"{}", mtime=0)[:-3], "Content-Encoding: gzip", None),
    ],
    ids=["utf-8", "latin-1", "no text", "gzip", "broken gzip"],
)
def test_decodes_response_body(content, header, body):
    sock = FakeSocket(make_http_response(content, header=header))
    assert Client(connect=sock.connect).get(URL, 10)[:2] == (200, body)
    assert (sock.connections, sock.requests) == (
        [("https", "service.test", 10)],
        ["GET /api?results=3"],
    )


def test_reuses_connection_per_host_even_after_error_status():
    sock = FakeSocket(
        make_http_response(),
        make_http_response(status=503),
        make_http_response(),
        make_http_response(),
    )
    client = Client(connect=sock.connect)
    responses = [
        client.get(url, 10)[:2]
        for url in (URL, URL, "https://other.test", "HTTPS://SERVICE.test")
    ]
    assert responses == [(200, "{}"), (503, None), (200, "{}"), (200, "{}")]
    assert [host for _, host, _ in sock.connections] == ["service.test", "other.test"]


def test_reconnects_after_server_closes_connection():
    sock = FakeSocket(make_http_response(), b"", make_http_response(b"[]"))
    client = Client(connect=sock.connect)
    assert [client.get(URL, 10).body for _ in range(2)] == ["{}", "[]"]
    assert len(sock.connections) == 2


def test_follows_redirect():
    sock = FakeSocket(
        make_http_response(b"", 302, "Location: /moved"), make_http_response()
    )
    assert Client(connect=sock.connect).get(URL, 10).body == "{}"
    assert sock.requests[1] == "GET /moved"


def test_raises_on_stalled_or_truncated_body():
    with pytest.raises(TimeoutError):
        Client(
            body_seconds=0.05,
            connect=FakeSocket(make_http_response(b"1" * 10_000), pause=0.01).connect,
        ).get(URL, 10)
    with pytest.raises(IncompleteRead):
        Client(connect=FakeSocket(make_http_response(b"12345")[:-2]).connect).get(
            URL, 10
        )


@pytest.mark.parametrize(
    "answers", [[], [make_http_response(b"", 302, "Location: file:///etc/hosts")]]
)
def test_rejects_file_scheme_in_url_or_redirect(answers):
    with pytest.raises(ValueError):
        Client(connect=FakeSocket(*answers).connect).get(
            URL if answers else f"file://{__file__}", 10
        )


def test_rate_limit_is_per_host(monkeypatch):
    delays = []
    limiter = RateLimiter(calls_per_second=0.01)
    monkeypatch.setattr(time, "sleep", delays.append)
    for url in (URL, "https://other.test", URL, "https://SERVICE.test/"):
        limiter.wait(url)
    assert delays == pytest.approx([0, 0, 100, 200], abs=5)


def test_all_requests_to_unreachable_host_are_attempted_with_shared_verifying_tls_context(
    monkeypatch,
):
    contexts = []

    def refuse_connection(connection):
        contexts.append(connection._context)
        raise ConnectionRefusedError

    monkeypatch.setattr(HTTPSConnection, "connect", refuse_connection)
    client = Client()
    for _ in range(5):
        with pytest.raises(ConnectionRefusedError):
            client.get(URL, 10)
    assert len(contexts) == 5
    assert [
        (context.verify_mode, context.check_hostname) for context in set(contexts)
    ] == [(ssl.CERT_REQUIRED, True)]


def test_uses_proxy_unless_host_is_in_no_proxy(monkeypatch):
    monkeypatch.setenv("https_proxy", "http://proxy.test:3128")
    monkeypatch.setenv("no_proxy", "near.test")
    proxied, direct = (
        open_connection("https", host, 10) for host in ("far.test", "near.test")
    )
    assert (proxied.host, proxied.port, proxied._tunnel_host, proxied.timeout) == (
        "proxy.test",
        3128,
        "far.test",
        10,
    )
    assert (direct.host, direct.port, direct._tunnel_host, direct.timeout) == (
        "near.test",
        443,
        None,
        10,
    )
