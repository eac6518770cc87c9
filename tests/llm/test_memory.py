"""What the operators' worker processes keep between two pieces of work."""

import pandas as pd

from tidemark.llm.common import map_frames


def test_freed_memory_is_given_back_after_each_frame(spark):
    def run(frames):
        kept = []
        for _ in frames:
            with open("/proc/self/statm") as f:
                yield pd.DataFrame({"mb": [int(f.read().split()[1]) * 4096 / 1e6]})
            blocks = [b"x" * 100_000 for _ in range(3000)]
            kept.append(blocks.pop())  # lies above the others, which the process then holds on to
            del blocks

    resident = [r.mb for r in spark.range(0, 30_000, 1, 1).transform(map_frames, run, "mb double").collect()]
    assert len(resident) == 3 and max(resident) < resident[0] + 100
