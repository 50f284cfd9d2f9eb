"""Songs that are heard in the same sessions.

Pairs of songs are counted session by session. A session with ``large`` songs
or more would give too many pairs, so the songs of such sessions are compared
in blocks instead: each task gets two blocks of songs, counts their common
sessions as a product of two matrices and keeps the best companions only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ids import number_rows
from playmart.session import stored_copy

LARGE_SESSION = 1000
SONGS_A_BLOCK = 1024
SESSIONS_AT_ONCE = 4096
PAIRS_A_TASK = 1_000_000


def _common_sessions(top: int, block: int):
    """Companions between the songs of one block and those of another.

    Rows of kind 'left' and 'right' are (session, song) of either block; those of
    kind 'count' hold sessions in which a pair was already counted.
    """
    def count(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left_block, right_block = keys
        counts = np.zeros((block, block), np.int64)
        sides = {}
        for side, start in (("left", left_block * block), ("right", right_block * block)):
            session, song = rows.loc[rows["kind"] == side, ["session_id", "song"]].to_numpy(np.int64).T
            sides[side] = session, song - start
        sessions = np.intersect1d(sides["left"][0], sides["right"][0])
        for at in range(0, len(sessions), SESSIONS_AT_ONCE):
            part = sessions[at:at + SESSIONS_AT_ONCE]
            heard = []
            for own, songs in sides.values():
                inside = np.isin(own, part)
                matrix = np.zeros((len(part), block), np.float32)
                matrix[np.searchsorted(part, own[inside]), songs[inside]] = 1
                heard.append(matrix)
            counts += (heard[0].T @ heard[1]).astype(np.int64)
        song, other, known = rows.loc[rows["kind"] == "count", ["song", "other", "sessions"]].to_numpy(np.int64).T
        np.add.at(counts, (song - left_block * block, other - right_block * block), known)
        if left_block == right_block:
            np.fill_diagonal(counts, 0)
        best = np.argsort(-counts, axis=1, kind="stable")[:, :top]
        song, place = np.nonzero(np.take_along_axis(counts, best, axis=1))
        other = best[song, place]
        return pd.DataFrame({"song": song + left_block * block, "other": other + right_block * block, "sessions": counts[song, other]})
    return count


def _in_blocks(heard: DataFrame, counted: DataFrame, top: int, block: int) -> DataFrame:
    """Best companions among the songs of ``heard``, pairs in ``counted`` included."""
    def of(column: str):
        return F.floor(F.col(column) / block)

    nothing = F.lit(None).cast("long")
    blocks = heard.select(of("song").alias("block")).distinct()
    own = heard.select("session_id", "song", of("song").alias("own")).crossJoin(blocks)
    rows = own.select(F.col("own").alias("i"), F.col("block").alias("j"), F.lit("left").alias("kind"), "session_id", "song",
                      nothing.alias("other"), nothing.alias("sessions"))
    rows = rows.unionByName(rows.withColumns({"i": F.col("j"), "j": F.col("i"), "kind": F.lit("right")}))
    rows = rows.unionByName(counted.select(of("song").alias("i"), of("other").alias("j"), F.lit("count").alias("kind"),
                                           nothing.alias("session_id"), "song", "other", "sessions"))
    return rows.groupBy("i", "j").applyInPandas(_common_sessions(top, block), "song long, other long, sessions long")


def heard_together(plays: DataFrame, top: int = 10, large: int = LARGE_SESSION, block: int = SONGS_A_BLOCK) -> DataFrame:
    """(song_id, rank, other_song_id, sessions): the ``top`` companions of each song.

    ``plays`` has session_id and song_id; rows with a null are left out and
    repeats count once. Equal companions are ordered by their id.
    """
    heard = plays.select("session_id", "song_id").where(F.col("session_id").isNotNull() & F.col("song_id").isNotNull()).distinct()
    heard = stored_copy(heard, "songs-heard")
    songs = number_rows(heard.select("song_id").distinct(), ["song_id"], "song", start=0)
    heard = stored_copy(heard.join(songs, "song_id").select(F.col("session_id").cast("long").alias("session_id"), "song"), "songs-by-session")
    sizes = heard.groupBy("session_id").agg(F.count(F.lit(1)).alias("songs"))
    big = stored_copy(sizes.where(F.col("songs") >= large).select("session_id"), "large-sessions")

    small = heard.join(big, "session_id", "left_anti")
    pairs = small.alias("a").join(small.alias("b"), "session_id").where(F.col("a.song") != F.col("b.song"))
    # All pairs of a song meet in one task, for counting and ranking; more pairs give more tasks, not larger ones.
    size = F.when(F.col("songs") < large, F.col("songs") * (F.col("songs") - 1))
    tasks = max(int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions")), (sizes.agg(F.sum(size)).first()[0] or 0) // PAIRS_A_TASK)
    counted = (pairs.select(F.col("a.song").alias("song"), F.col("b.song").alias("other")).repartition(tasks, "song")
               .groupBy("song", "other").agg(F.count(F.lit(1)).alias("sessions")))
    if not big.isEmpty():
        often = heard.join(big, "session_id", "left_semi")
        among = often.select("song").distinct().withColumn("big", F.lit(True))
        counted = stored_copy(counted.join(among, "song", "left").join(
            among.select(F.col("song").alias("other"), F.col("big").alias("other_big")), "other", "left"), "song-pairs")
        both = F.coalesce(F.col("big") & F.col("other_big"), F.lit(False))
        counted = (counted.where(~both).select("song", "other", "sessions")
                   .unionByName(_in_blocks(often, counted.where(both), top, block)))

    rank = F.row_number().over(Window.partitionBy("song").orderBy(F.desc("sessions"), "other"))
    best = counted.withColumn("rank", rank).where(F.col("rank") <= top)
    others = songs.select(F.col("song").alias("other"), F.col("song_id").alias("other_song_id"))
    return best.join(songs, "song").join(others, "other").select("song_id", "rank", "other_song_id", "sessions")
