"""Requests to the market data service, one call per planned request.

A transport is a picklable callable ``transport(params) -> (status, body, error)``
run inside Spark tasks. It must not raise: a timeout gives a NULL status.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request

# Request parameters sent to the service, by their names in a plan row.
QUERY_PARAMETERS = {
    "document_type": "documentType",
    "process_type": "processType",
    "in_domain": "in_Domain",
    "out_domain": "out_Domain",
    "period_start": "periodStart",
    "period_end": "periodEnd",
}


class HttpTransport:
    """GET ``base_url`` with the plan's parameters and the access token, 30 second timeout."""

    def __init__(self, base_url: str, token: str, timeout: float = 30.0):
        self.base_url = base_url
        self.token = token
        self.timeout = timeout

    def url(self, params: dict) -> str:
        query = {"securityToken": self.token}
        for column, name in QUERY_PARAMETERS.items():
            if params.get(column) is not None:
                query[name] = params[column]
        return f"{self.base_url}?{urllib.parse.urlencode(query)}"

    def __call__(self, params: dict):
        try:
            with urllib.request.urlopen(self.url(params), timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"{exc.code} Client Error: {exc.reason} for url: {exc.url}"
        except TimeoutError as exc:
            return None, None, f"Read timed out. (read timeout={self.timeout}): {exc}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
