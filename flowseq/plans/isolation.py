"""Going on with the other inputs when one of them makes a job fail."""

from __future__ import annotations

from collections.abc import Callable

# So many inputs failing one after another, without a success, point to a fault of the whole job.
MOST_FAILED = 20


def run_isolated(names: list[str], run: Callable[[list[str]], None], most_failed: int = MOST_FAILED) -> dict[str, str]:
    """Run a job on all inputs at once; if it fails, on halves of them, down to single ones.

    ``run`` must be repeatable, as inputs beside a failing one are tried again.  Returns
    the reason for each input that failed alone.  Raises the last error once
    ``most_failed`` inputs have failed and none has worked.
    """
    failed: dict[str, str] = {}
    waiting, worked = [names] if names else [], False
    while waiting:
        group = waiting.pop()
        try:
            run(group)
            worked = True
        except Exception as error:
            if len(group) > 1:
                middle = len(group) // 2
                waiting += [group[middle:], group[:middle]]
                continue
            failed[group[0]] = (str(error).strip() or type(error).__name__).splitlines()[0][:500]
            if len(failed) >= most_failed and not worked:
                raise
    return failed
