"""Transports for the live catalog and document store.

A transport is a picklable callable ``(url, headers) -> (status, headers,
body)``. Spark ships it to the executors, where each task uses it for its own
slice of requests. :class:`UrlTransport` speaks HTTP(S) with the standard
library; :class:`RecordedTransport` replays responses held in memory, and
:class:`SavedTransport` those of a saved crawl.
"""

from __future__ import annotations

import hashlib
import json
import urllib.error
import urllib.request


class UrlTransport:
    """Plain HTTP(S) GET with a timeout; error statuses are returned, not raised."""

    def __init__(self, timeout: float = 60.0, headers: dict | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def __call__(self, url: str, headers: dict | None = None):
        request = urllib.request.Request(url, headers={**self.headers, **(headers or {})})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, {k.lower(): v for k, v in response.headers.items()}, response.read()
        except urllib.error.HTTPError as err:
            return err.code, {k.lower(): v for k, v in (err.headers or {}).items()}, err.read()


class RecordedTransport:
    """Replay responses keyed by (url, value of one request header); a
    recorded exception is raised, as a failed connection would be."""

    def __init__(self, responses: dict, key_header: str | None = None):
        self.responses = dict(responses)
        self.key_header = key_header

    def __call__(self, url: str, headers: dict | None = None):
        key = (url, (headers or {}).get(self.key_header)) if self.key_header else url
        if key not in self.responses:
            return 404, {}, b""
        recorded = self.responses[key]
        if isinstance(recorded, Exception):
            raise recorded
        status, response_headers, body = recorded
        return status, dict(response_headers), body


class SavedTransport:
    """Replay a crawl saved in a shared folder: a JSON file for each response, with
    ``headers`` and ``body`` (text)."""

    def __init__(self, folder: str, key_header: str | None = None):
        self.folder, self.key_header = folder.rstrip("/"), key_header

    def path(self, url: str, key: str | None = None) -> str:
        """The file of the response to ``url``, asked for with ``key`` in the key header."""
        return f"{self.folder}/{hashlib.sha256(f'{url} {key or str()}'.encode()).hexdigest()}.json"

    def __call__(self, url: str, headers: dict | None = None):
        from granary.sources.store import file_system

        filesystem, path = file_system(self.path(url, (headers or {}).get(self.key_header)))
        try:
            with filesystem.open_input_stream(path) as source:
                saved = json.loads(source.read())
        except FileNotFoundError:
            return 404, {}, b""
        return 200, saved["headers"], saved["body"].encode()
