"""Response files taken up as they arrive. All pages here are made up for the test."""

import json

from hiringlake.sources.storage import Warehouse
from hiringlake.streaming import responses


def test_each_file_is_taken_up_once(spark, tmp_path):
    feed = spark.createDataFrame([(0, ("7", "Sales"))], "element_no int, attributes struct<groupJobFunctionId:string,groupJobFunctionName:string>")
    folder, wh = tmp_path / "saved", Warehouse(spark, str(tmp_path / "warehouse"))

    def save(path, text):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text)

    def run():
        responses.take_up_responses(wh, str(folder), feed)
        return sorted((str(r.load_date), r.page_seq, r.group_name, r.hit_pos, r.job_id, r.title) for r in responses.stored_sightings(wh).collect())

    page = json.dumps({"data": [{"jobId": 1, "jobTitle": "Clerk é"}, {"jobId": 2}]}, indent=1, ensure_ascii=False).encode()
    save("2024-01-02/7/10.json", page)
    save("2024-01-02/7/11.json", b"")
    save("2024-01-02/7/12.json", b'{"data": [\xff\xfe')
    save("2024-01-02/7/notes.txt", page)
    first = [("2024-01-02", 10, "Sales", 0, "1", "Clerk é"), ("2024-01-02", 10, "Sales", 1, "2", None)]
    assert run() == first
    save("2024-01-01/None/13.json", b'{"data": [{"jobId": 3}]}\r\n')
    assert run() == [("2024-01-01", 13, None, 0, "3", None), *first]
    assert len(run()) == 3
