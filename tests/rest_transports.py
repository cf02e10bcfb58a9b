"""Transports for the REST source tests; made-up responses, no network."""

import os

PAGE = '[{"id": "p%s", "name": "Brewery %s"}]'


def flaky(url: str, timeout: float):
    """Fails twice with 503 for each page, then answers (state kept in files)."""
    folder, page = url.rsplit("/", 1)
    marker = os.path.join(folder, f"tries-{page}")
    tries = int(open(marker).read()) if os.path.exists(marker) else 0
    with open(marker, "w") as f:
        f.write(str(tries + 1))
    if tries < 2:
        return 503, "busy"
    return 200, PAGE % (page, page)


def always_down(url: str, timeout: float):
    return 500, "down"
