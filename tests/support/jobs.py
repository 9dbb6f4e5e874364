"""Helpers for injecting crashes into jobs and inspecting the data they loaded."""

from gaugebook.plans import ingestion as journal


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def collect_loaded_samples(ingestion) -> list[tuple[str, int]]:
    return sorted(
        map(tuple, ingestion.results.read().select("source_file", "sample").collect())
    )


def inject_crash(
    monkeypatch,
    step_name,
    before_crash=lambda original, *args: None,
    owner=journal,
    calls=0,
):
    """Patch a step to run normally `calls` times, then call `before_crash` and raise `SimulatedCrash`."""
    original = getattr(owner, step_name)
    remaining_calls = iter(range(calls))

    def crashing_step(*args, **kwargs):
        if next(remaining_calls, None) is not None:
            return original(*args, **kwargs)
        before_crash(original, *args)
        raise SimulatedCrash

    monkeypatch.setattr(owner, step_name, crashing_step)


def complete_step(step, *args):
    """Run the step. Pass this to `inject_crash` to crash just after the step completes."""
    step(*args)
