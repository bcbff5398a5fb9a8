"""Run one job from the command line and write its result as Parquet.

    python -m segue JOB DATA_DIR OUT_DIR [--master local[8]] [--param key=value ...]

``JOB`` is the name of a job function in ``segue.plans`` (for example
``continue_playlists`` or ``track_popularity``); parameters are passed as keyword
arguments, with integers and floats converted.
"""

from __future__ import annotations

import argparse
import inspect

from segue.plans import continuation, corpus, delivery, evaluation, popularity, search, vectors

MODULES = (continuation, corpus, delivery, evaluation, popularity, search, vectors)


def jobs() -> dict:
    """Job functions by name: public functions of the plan modules taking (spark, data_dir, ...)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="segue", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)
    from segue.session import build_session
    spark = build_session(args.master)
    params = dict(p.split("=", 1) for p in args.param)
    result = jobs()[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.out_dir)
    spark.stop()


if __name__ == "__main__":
    main()
