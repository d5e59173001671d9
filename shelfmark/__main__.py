"""Run one catalogue job from the command line (``python -m shelfmark`` or ``spark-submit``).

    python -m shelfmark search_by_author /data/catalogue --param term=soft --show 20
    python -m shelfmark key_violations /data/catalogue --write /data/reports/keys
    python -m shelfmark import_dump /data/dump.sql --param out_dir=/data/catalogues

The result is either shown or written as Parquet to a new folder; an existing
folder is never overwritten.
"""

from __future__ import annotations

import argparse
import inspect

from shelfmark import jobs
from shelfmark.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and not name.startswith("_")
                  and getattr(fn, "__module__", "") == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] in (["spark", "location"],
                                                                     ["spark", "dump_path"]))


def _parse_param(text: str) -> tuple[str, object]:
    key, _, value = text.partition("=")
    for kind in (int, float):
        try:
            return key, kind(value)
        except ValueError:
            pass
    return key, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("location", help="folder holding one <table>.parquet per catalogue table "
                                         "(for import_dump: the dump file or folder)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = build_session(f"shelfmark-{args.job}")
    result = getattr(jobs, args.job)(spark, args.location, **dict(map(_parse_param, args.param)))
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
