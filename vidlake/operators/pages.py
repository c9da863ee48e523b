"""Flattening landed API response pages into entity rows.

Pages are stored as returned: one row per page with an ``items`` array of
nested structs.  Each flattener explodes ``items`` (keeping the element's
position where order matters) and selects nested fields, so the work is a
narrow, codegen'd projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.values import join_tags, whole_number
from vidlake.operators.dedup import first_per_group


def flatten_channels(pages: DataFrame) -> DataFrame:
    """One channel record per element of ``items`` (every element, not only the first)."""
    it = F.col("item")
    exploded = pages.select("run_id", "page_id", F.posexplode("items").alias("item_no", "item"))
    return exploded.select(
        "run_id", "page_id", F.col("item_no").cast("int"),
        it["id"].alias("channel_id"),
        it["snippet"]["title"].alias("channel_name"),
        it["snippet"]["publishedAt"].alias("published_at"),
        whole_number(it["statistics"]["subscriberCount"]).alias("subscriber_count"),
        whole_number(it["statistics"]["viewCount"]).alias("total_views"),
        whole_number(it["statistics"]["videoCount"]).alias("video_count"),
        it["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist_id"))


def uploads_playlists(channels: DataFrame) -> DataFrame:
    """(run_id, playlist_id, channel_id): each run's uploads playlists, once each.

    A playlist named by several channels of a run is given to the smallest
    channel id.
    """
    return (channels.filter(F.col("uploads_playlist_id").isNotNull())
            .groupBy("run_id", F.col("uploads_playlist_id").alias("playlist_id"))
            .agg(F.min("channel_id").alias("channel_id")))


def upload_ids(channels: DataFrame, playlist_pages: DataFrame) -> DataFrame:
    """Video ids listed on the uploads playlist pages of each run's channels.

    ``channels`` are flattened channel rows.  Playlist pages whose playlist no
    channel of the same run names give no rows; null video ids are dropped.
    """
    listed = playlist_pages.select(
        "run_id", F.col("request_playlist_id").alias("playlist_id"), "page_id",
        F.posexplode("items").alias("position", "item"))
    listed = listed.select("run_id", "playlist_id", "page_id", F.col("position").cast("int"),
                           F.col("item")["contentDetails"]["videoId"].alias("video_id"))
    listed = listed.filter(F.col("video_id").isNotNull())
    out = listed.join(uploads_playlists(channels), ["run_id", "playlist_id"], "inner")
    return out.select("run_id", "channel_id", "playlist_id", "page_id", "position", "video_id")


def flatten_videos(pages: DataFrame) -> DataFrame:
    """The eight raw video columns per element of ``items``; counters default to 0, tags to ''."""
    it = F.col("item")
    exploded = pages.select("run_id", "page_id", F.explode("items").alias("item"))
    return exploded.select(
        "run_id", "page_id", it["id"].alias("video_id"),
        it["snippet"]["title"].alias("title"),
        it["snippet"]["publishedAt"].alias("published_at"),
        whole_number(it["statistics"]["viewCount"]).alias("view_count"),
        whole_number(it["statistics"]["likeCount"]).alias("like_count"),
        whole_number(it["statistics"]["commentCount"]).alias("comment_count"),
        it["contentDetails"]["duration"].alias("duration"),
        join_tags(it["snippet"]["tags"]).alias("tags"))


def flatten_comments(pages: DataFrame) -> DataFrame:
    """Top-level comments per element of ``items`` with their 1-based relevance rank.

    ``comment_id`` is the thread id and ``video_id`` the requested video;
    nulls stay null.
    """
    snip = F.col("item")["snippet"]["topLevelComment"]["snippet"]
    exploded = pages.select("run_id", "page_id", "request_video_id",
                            F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "run_id", "page_id", (F.col("pos") + 1).cast("int").alias("relevance_rank"),
        F.col("request_video_id").alias("video_id"), F.col("item")["id"].alias("comment_id"),
        snip["authorDisplayName"].alias("author_display_name"),
        snip["publishedAt"].alias("published_at"), snip["textDisplay"].alias("text_display"),
        snip["likeCount"].alias("like_count"))


def lookup_videos(videos: DataFrame, listed: DataFrame) -> DataFrame:
    """Detail rows of videos listed in the same run, with the listing channel.

    The listing is reduced to one row per (run, video) first (smallest channel
    id), so an id listed many times never multiplies detail rows.
    """
    owners = listed.groupBy("run_id", "video_id").agg(F.min("channel_id").alias("channel_id"))
    return videos.join(owners, ["run_id", "video_id"], "inner").select(*videos.columns, "channel_id")


def top_videos(videos: DataFrame, k: int = 100, per=("run_id", "channel_id")) -> DataFrame:
    """Per group the ``k`` most-viewed videos (a repeated video counts once, at its highest count)."""
    per = list(per)
    best = videos.groupBy(*per, "video_id").agg(F.max("view_count").alias("view_count"))
    return first_per_group(best, per, [F.col("view_count").desc_nulls_last(), F.col("video_id").asc()], k)


def cap_comments(comments: DataFrame, cap: int = 100, page_size: int = 100) -> DataFrame:
    """At most ``min(page_size, cap)`` comments per run and video, in relevance order."""
    return first_per_group(comments, ["run_id", "video_id"],
                           [F.col("relevance_rank").asc(), F.col("page_id").asc()], min(page_size, cap))


def comments_of_top_videos(videos: DataFrame, comments: DataFrame, k: int = 100,
                           cap: int = 100) -> DataFrame:
    """The first ``cap`` comments of each of the ``k`` most-viewed videos per run and channel."""
    chosen = top_videos(videos, k).select("run_id", "video_id").distinct()
    kept = comments.join(chosen, ["run_id", "video_id"], "left_semi").select(*comments.columns)
    return cap_comments(kept, cap)
