"""Language model clients for the question jobs.

A model is any picklable callable that takes a request and lazily yields `(status, body)` pairs, making one
call per pair consumed. A request is a mapping that contains `system_prompt`, `message`, `reply_key` and the
columns of the question's row. A successful body is `{"<reply_key>": "..."}`.
"""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from typing import Any

Request = Mapping[str, Any]
Response = tuple[int | None, str | None]
Model = Callable[[Request], Iterable[Response]]

HTTP_OK = 200
HTTP_UNAVAILABLE = 503


@dataclass(frozen=True)
class ReplayModel:
    """Replays the recorded statuses and reply from two columns of the question's row."""

    statuses: str
    reply: str

    def __call__(self, request: Request) -> Iterator[Response]:
        for status in request[self.statuses] or ():
            yield status, request[self.reply] if status == HTTP_OK else None


SQL_REPLAY_MODEL = ReplayModel("sql_statuses", "sql_reply")
NARRATION_REPLAY_MODEL = ReplayModel("narration_statuses", "narration_reply")


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for a hosted or local chat-completions endpoint. Requests JSON output at temperature 0.

    `key_variable` names the executor environment variable that holds the API key, if one is needed,
    so that the key itself is never serialized with a task.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0
    first_pause_seconds: float = 1.0

    def __call__(self, request: Request) -> Iterator[Response]:
        for retry in count():
            yield self._post(request)
            time.sleep(self.first_pause_seconds * 2**retry)

    def _post(self, request: Request) -> Response:
        reply_key = request["reply_key"]
        reply_schema = {
            "type": "object",
            "properties": {reply_key: {"type": "string"}},
            "required": [reply_key],
        }
        body = {
            "model": self.model,
            "temperature": 0,
            "response_format": {
                "type": "json_schema",
                "json_schema": {"name": reply_key, "schema": reply_schema},
            },
            "messages": [
                {"role": "system", "content": request["system_prompt"]},
                {"role": "user", "content": request["message"]},
            ],
        }
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        http_request = urllib.request.Request(
            self.url, json.dumps(body).encode(), headers
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return HTTP_OK, json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as exc:
            return exc.code, None
        except OSError:
            return HTTP_UNAVAILABLE, None


def plain_narrator(request: Request) -> Iterator[Response]:
    """Narrate without a model: quote a single-row result, or return a fixed message for any other result."""
    if request["row_count"] == 0:
        answer = "The query matched no rows; check its filters before concluding that there are none."
    elif request["row_count"] == 1:
        header, _, cells = request["result_text"].partition("\n")
        answer = f"The result for {header} is {cells}."
    else:
        answer = "The answer is a table of several rows, which is stored in full."
    yield HTTP_OK, json.dumps({request["reply_key"]: answer})
