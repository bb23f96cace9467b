"""Run test modules in parallel worker processes, since small Spark queries leave most cores idle.

Each worker has its own SparkSession and runs whole modules. Set TEST_WORKERS=1 to run serially.
"""

import multiprocessing
import os
import warnings
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from multiprocessing.connection import Connection, wait

import pytest
from _pytest.runner import runtestprotocol


def run_in_workers(session: pytest.Session) -> bool:
    """Run the tests in workers and report the results, or return False to defer to pytest."""
    sorted_items = sorted(session.items, key=lambda item: item.path)
    modules = [
        list(items) for _, items in groupby(sorted_items, lambda item: item.path)
    ]
    num_workers = min(
        int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 4))), len(modules)
    )
    options = session.config.option
    if num_workers < 2 or session.testsfailed or options.collectonly or options.usepdb:
        return False

    # No SparkSession exists yet, so the only other threads are idle pools from imported libraries.
    warnings.filterwarnings(
        "ignore", ".*multi-threaded, use of fork", DeprecationWarning
    )
    context = multiprocessing.get_context("fork")
    module_counter = context.Value("i", 0)
    workers = {}
    session.config._tmp_path_factory.getbasetemp()
    for _ in range(num_workers):
        receiver, sender = context.Pipe(duplex=False)
        workers[receiver] = context.Process(
            target=_run_worker, args=(session, modules, module_counter, sender)
        )
        workers[receiver].start()
        sender.close()

    hooks = session.config.hook
    for message in _receive_messages(list(workers)):
        report = hooks.pytest_report_from_serializable(
            config=session.config, data=message
        )
        hooks.pytest_runtest_logreport(report=report)
        if session.shouldfail:
            for worker in workers.values():
                worker.terminate()
            raise session.Failed(session.shouldfail)
    for worker in workers.values():
        worker.join()
        if worker.exitcode:
            raise session.Failed(f"A test process ended with status {worker.exitcode}")
    return True


def _receive_messages(receivers: list[Connection]) -> Iterator[dict]:
    while receivers:
        for receiver in wait(receivers):
            try:
                yield receiver.recv()
            except EOFError:
                receivers.remove(receiver)


def _run_worker(
    session: pytest.Session, modules: list[list], taken, sender: Connection
) -> None:
    def acquire_next_module() -> list | None:
        with taken.get_lock():
            taken.value += 1
            return modules[taken.value - 1] if taken.value <= len(modules) else None

    config = session.config
    capture = config.pluginmanager.getplugin("capturemanager")
    capture.stop_global_capturing()
    capture.start_global_capturing()
    items = chain.from_iterable(iter(acquire_next_module, None))
    for item, next_item in pairwise(chain(items, [None])):
        for report in runtestprotocol(item, log=False, nextitem=next_item):
            sender.send(
                config.hook.pytest_report_to_serializable(config=config, report=report)
            )
