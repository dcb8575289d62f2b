"""Reference SQL for the language model jobs. Jobs that require the tokenizer are not covered."""

DATASET_SPLITS = """
SELECT doc_id, coalesce(split_name, if(('0x' || md5(text)[:8])::BIGINT % 100 < 10, 'validation', 'train')) AS split,
       split_name IS NULL AS drawn
FROM text_files WHERE text IS NOT NULL
"""
