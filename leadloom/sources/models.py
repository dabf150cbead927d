"""Client for language model endpoints."""

import json
import urllib.request
from collections.abc import Callable

from pyspark.sql import SparkSession

from leadloom.operators.generation import Writer

MODEL_URL_KEY = "spark.leadloom.model.url"
MODEL_NAME_KEY = "spark.leadloom.model.name"


def create_chat_writer(
    url: str,
    model: str,
    temperature: float = 0.4,
    timeout_seconds: float = 120,
    open_url: Callable | None = None,
) -> Writer:
    """Create a writer that posts each row's ``prompt`` to a chat-completions API, which most model servers support."""
    open_url = open_url or urllib.request.urlopen

    def request_completion(row: dict) -> str:
        messages = [{"role": "user", "content": row["prompt"]}]
        payload = {"model": model, "temperature": temperature, "messages": messages}
        request = urllib.request.Request(
            url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        with open_url(request, timeout=timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return request_completion


def get_configured_writer(spark: SparkSession) -> tuple[str, Writer] | None:
    """Return the model name and writer from the session config, or None if no model URL is set."""
    url = spark.conf.get(MODEL_URL_KEY, None)
    if url is None:
        return None
    model_name = spark.conf.get(MODEL_NAME_KEY)
    return model_name, create_chat_writer(url, model_name)
