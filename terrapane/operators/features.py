"""Texture feature stacks: naming their bands, and routing feature layer files.

A feature stack holds, per pixel, the outputs of one texture family at
several window sizes, ordered by scale and then by output.  The family and
the scales are read from the stack's file name; the output labels of each
family are fixed by :data:`FAMILY_OUTPUTS`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapane.functions import names as N
from terrapane.functions.columns import nan_to_null
from terrapane.functions.periods import day_label, period_first_day, period_from_parts, period_last_day

#: Output labels of each texture family, in band order.
FAMILY_OUTPUTS: dict[str, tuple[str, ...]] = {
    "fourier": ("mean", "variance"),
    "gabor": ("mean", "variance", *[f"filter_{i}" for i in range(1, 15)]),
    "hog": ("max", "mean", "variance", "skew", "kurtosis"),
    "lac": ("lac",),
    "lbpm": ("max", "mean", "variance", "skew", "kurtosis"),
    "mean": ("mean", "variance"),
    "ndvi": ("mean", "variance"),
    "orb": ("max", "mean", "variance", "skew", "kurtosis"),
    "pantex": ("min",),
    "sfs": ("max_line_length", "min_line_length", "mean", "w_mean", "std",
            "max_ratio_of_orthogonal_angles"),
}

#: Window sizes of each family, as the texture jobs run them.
FAMILY_SCALES = {f: (31, 51, 71) if f in ("fourier", "orb", "sfs") else (3, 5, 7) for f in FAMILY_OUTPUTS}
#: Every layer of an image as (family, scale, output): the order of a feature vector.
LAYERS = [(f, s, o) for f, outs in FAMILY_OUTPUTS.items() for s in FAMILY_SCALES[f] for o in outs]

#: Families whose layers the filing job accepts.
ALLOWED_FAMILIES = tuple(sorted(FAMILY_OUTPUTS))


def outputs_map() -> Column:
    """Literal map family -> array of output labels."""
    pairs = []
    for fam, outs in FAMILY_OUTPUTS.items():
        pairs += [F.lit(fam), F.array(*[F.lit(o) for o in outs])]
    return F.create_map(*pairs)


def parse_stack_path(path: str | Column = "path") -> dict[str, Column]:
    """Folder, family and scale list of a stack path, and why parsing failed."""
    file = N.file_name(path)
    scale_token = N.group(file, N.STACK_SCALES, 1)
    family = N.group(file, N.STACK_FAMILY, 1)
    scales = F.transform(F.split(scale_token, "-"), lambda s: s.try_cast("int"))
    reason = (F.when(scale_token.isNull() | F.exists(scales, lambda s: s.isNull()), "no scales")
              .when(family.isNull(), "no family"))
    return {"folder": N.parent_name(path), "feature": family, "scales": scales, "reason": reason}


def parse_feature_paths(stacks: DataFrame) -> DataFrame:
    """One row per distinct stack path: folder, family, scales, and a failure reason."""
    p = parse_stack_path()
    paths = stacks.select("path").distinct()
    return paths.select("path", p["folder"].alias("folder"), p["feature"].alias("feature"),
                        p["scales"].alias("scales"), p["reason"].alias("reason"))


def _checked_stacks(stacks: DataFrame) -> DataFrame:
    p = parse_stack_path()
    outs = F.element_at(outputs_map(), p["feature"])
    n = F.size(outs)
    reason = F.coalesce(
        p["reason"],
        F.when(outs.isNull(), F.lit("unknown family")),
        F.when(F.size("values") != n * F.size(p["scales"]), F.lit("band count mismatch")))
    return stacks.select("*", p["folder"].alias("folder"), p["feature"].alias("feature"),
                         p["scales"].alias("scales"), outs.alias("outputs"), reason.alias("reason"))


def quarantined_stacks(stacks: DataFrame) -> DataFrame:
    """Stack pixel rows that cannot be labelled, with the reason."""
    return _checked_stacks(stacks).where(F.col("reason").isNotNull()).select(
        "path", "x", "y", "reason")


def _image_name() -> Column:
    """The stack's folder without its trailing family."""
    trimmed = F.expr("substring(folder, 1, length(folder) - length(feature) - 1)")
    return F.when(F.col("folder").endswith(F.concat(F.lit("_"), F.col("feature"))),
                  trimmed).otherwise(F.col("folder"))


def label_feature_bands(stacks: DataFrame) -> DataFrame:
    """One row per stack element: family, scale, output label, layer name and value.

    Element ``k`` (from 1) of a family with ``n`` outputs has scale index
    ``(k - 1) div n`` and output index ``(k - 1) mod n``.  The label table is
    a literal map, so labelling is a projection after ``posexplode``, with no
    join.
    """
    good = _checked_stacks(stacks).where(F.col("reason").isNull())
    exploded = good.select("path", "x", "y", "folder", "feature", "scales", "outputs",
                           F.posexplode("values").alias("k", "v"))
    n = F.size("outputs")
    scale = F.element_at("scales", (F.floor(F.col("k") / n) + 1).cast("int"))
    output = F.element_at("outputs", (F.pmod(F.col("k"), n) + 1).cast("int"))
    image = _image_name()
    return exploded.select(
        "path", "x", "y", "feature", scale.alias("scale"), output.alias("output"),
        F.format_string("%s_%s_SC%d_%s", image, F.col("feature"), scale, output).alias("layer"),
        nan_to_null("v").alias("value"))


def feature_matrix(stacks: DataFrame) -> DataFrame:
    """One vector of all texture layers per pixel of an image: image, x, y, features, present.

    ``features`` has a fixed slot for each of :data:`LAYERS`; a layer that is
    missing or NaN at the pixel is NULL, and ``present`` counts the others.
    Of several values for a slot the largest counts.  Stacks cross the
    shuffle as they are, and only then are spread over the slots, so it
    carries no empty ones.
    """
    groups = list(dict.fromkeys((f, s) for f, s, _ in LAYERS))
    number = F.create_map(*[F.lit(v) for i, (f, s) in enumerate(groups) for v in (f"{f} {s}", i)])
    rows = (_checked_stacks(stacks).where(F.col("reason").isNull())
            .select(_image_name().alias("image"), "x", "y", "feature", "scales", F.size("outputs").alias("n"), "values")
            .repartition("image", "x", "y")
            .select("*", F.posexplode("scales").alias("k", "scale"))
            .select("image", "x", "y",
                    F.try_element_at(number, F.concat_ws(" ", "feature", "scale")).alias("group"),
                    F.slice("values", F.col("k") * F.col("n") + 1, F.col("n")).alias("values")))
    slots = [F.max(F.when(F.col("group") == i, nan_to_null(F.get("values", F.lit(k))))).alias(f"{f}_{s}_{o}")
             for i, (f, s) in enumerate(groups) for k, o in enumerate(FAMILY_OUTPUTS[f])]
    wide = rows.groupBy("image", "x", "y").agg(*slots)
    features = F.array(*[F.col(f"{f}_{s}_{o}") for f, s, o in LAYERS])
    return (wide.select("image", "x", "y", features.alias("features"))
            .withColumn("present", F.size(F.filter("features", lambda v: v.isNotNull()))))


def route_layers(listing: DataFrame, allowed: Sequence[str] = ALLOWED_FAMILIES) -> DataFrame:
    """Status, reason and filing target of each listed file.

    Accepted feature layers are filed as
    ``{zone}/{family}_{start}_{end}/{family}_sc{scale}_{output}.tif`` with the
    quarter's first and last days; a known pattern with another family is
    ``Feature not recognized``; anything else is ``Filename pattern mismatch``.
    """
    name = N.file_name("path")
    p = N.FEATURE_LAYER
    match = name.rlike(p)
    family = N.group(name, p, 4)
    ok = match & family.isin(list(allowed))
    period = period_from_parts(N.group(name, p, 1), N.group(name, p, 2))
    target = F.format_string("%s/%s_%s_%s/%s_sc%s_%s.tif", N.group(name, p, 3), family,
                             day_label(period_first_day(period)), day_label(period_last_day(period)),
                             family, N.group(name, p, 5), N.group(name, p, 6))
    status = F.when(ok, "success").otherwise("error")
    reason = (F.when(ok, F.lit(None)).when(match, "Feature not recognized")
              .otherwise("Filename pattern mismatch"))
    return listing.select("path", status.alias("status"), reason.cast("string").alias("reason"),
                          F.when(ok, target).alias("target"))


def routing_summary(routed: DataFrame) -> DataFrame:
    """Total, accepted and failed counts of a routing, failures split by reason."""
    return routed.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == "success").alias("accepted"),
        F.count_if(F.col("status") == "error").alias("failed"),
        F.count_if(F.col("reason") == "Feature not recognized").alias("not_recognized"),
        F.count_if(F.col("reason") == "Filename pattern mismatch").alias("mismatched"))


def file_layers(routed: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Copy the accepted layer files to their filed targets; report each copy.

    ``routed`` comes from :func:`route_layers`; sources are ``path`` read
    relative to ``source_root`` when not absolute, targets are written below
    ``target_root``.  Each task copies the files of its rows through the
    Arrow file-system layer, so no file passes through the driver.  A rerun
    copies every file again; a missing source is reported, not raised.
    """
    import pandas as pd
    from pyarrow import fs as pafs
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField("path", StringType()), StructField("target", StringType()),
                         StructField("copied", StringType())])

    def copy(batches):
        for pdf in batches:
            out = []
            for path, target in zip(pdf["path"], pdf["target"]):
                src = path if path.startswith("/") or "://" in path else f"{source_root}/{path}"
                dst = f"{target_root.rstrip('/')}/{target}"
                sfs, spath = pafs.FileSystem.from_uri(src)
                dfs, dpath = pafs.FileSystem.from_uri(dst)
                info = sfs.get_file_info(spath)
                if info.type != pafs.FileType.File:
                    out.append((path, target, "missing source"))
                    continue
                dfs.create_dir(dpath.rsplit("/", 1)[0], recursive=True)
                with sfs.open_input_stream(spath) as fin, dfs.open_output_stream(dpath) as fout:
                    while chunk := fin.read(1 << 22):
                        fout.write(chunk)
                out.append((path, target, "copied"))
            yield pd.DataFrame(out, columns=["path", "target", "copied"])

    accepted = routed.where(F.col("status") == "success").select("path", "target")
    return accepted.mapInPandas(copy, schema)
