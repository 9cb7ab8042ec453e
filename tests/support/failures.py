"""Fault injection helpers for interrupting a job at critical points."""

from contextlib import contextmanager

import pytest

from tumbleturn.sources.releases import Draft


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_at_release(number, published=False):
    """Raise ``Stopped`` once a job has written release ``number``.

    The failure occurs just before publishing, or just after if ``published`` is true.
    """
    original_publish = Draft.publish

    def publish_with_failure(draft, **metadata):
        if draft.number != number:
            return original_publish(draft, **metadata)
        if published:
            original_publish(draft, **metadata)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "publish", publish_with_failure)
        yield
