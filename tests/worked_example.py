"""Synthetic CSV exports with source-system file names, small enough to verify by hand."""

from pathlib import Path

_STEP_HEADER = (
    "step_id,serial_no,workorder,trans_seq,sn_attr_code,operation,status,"
    "datetime_checkin,datetime_checkout\n"
)
_STEPS = """\
1,1001.0,RMA3000010001-1001,1,1,RMA01,PASS,2023-08-20 08:00:00,2023-08-20 09:00:00
2,1001,RMA3000010001-1001,2,1,RMA08,PASS,2023-08-20 10:00:00,2023-08-20 11:00:00
3,1001,RMA3000010001-1001,3,1,RMA09,PASS,2023-08-20 12:00:00,2023-08-20 13:00:00
4,1001,RMA3000010001T1-1001,4,1,RMA08,PASS,2023-08-21 08:00:00,2023-08-21 09:00:00
5,1001,RMA3000010001RMA-1001,5,1,RMA99,PASS,2023-08-22 08:00:00,2023-08-22 09:00:00
6,1001,RMA3000010001-9999,6,1,RMA09,CHECKIN,2023-08-23 08:00:00,
7,1002,RMA3000010002-1002,1,1,RMA01,PASS,2023-08-20 08:00:00,2023-08-20 09:00:00
8,1002,RMA3000010002-1002,2,1,RMA20,Shipped,2023-08-21 08:00:00,2023-08-21 09:00:00
9,1004,RMA3000010004-1004,1,1,RMA30,PASS,2023-08-20 08:00:00,2023-08-20 09:00:00
10,1005,RMA3000010005,1,1,RMA01,PASS,2023-08-20 08:00:00,2023-08-20 09:00:00
11,1006,WO-1006,1,1,RMA20,,2023-08-20 08:00:00,2023-08-20 09:00:00
12,1007,RMA3000010007-1007,1,1,RMA01,PASS,2023-08-20 08:00:00,2023-08-20 09:00:00
13,1007.0,RMA3000010007-1007,1,1,RMA20,SCRAPPED,2023-08-21 08:00:00,2023-08-21 09:00:00
"""
_CURRENT_STEPS = "".join(
    _STEPS.splitlines(True)[step_id - 1] for step_id in (6, 8, 9, 10, 11, 13)
)

EXPORTS = {
    "Process all.csv": _STEP_HEADER + _STEPS,
    "process_current_operation.csv": _STEP_HEADER + _CURRENT_STEPS,
    "operations_mapping.csv": """\
operation,OPN_Map
RMA01,Receiving
RMA08,Debug
RMA09,Verification
RMA20,Closing
RMA30,
""",
    "Parameter all.csv": '''\
parameter_id,serial_no,trans_seq,sn_attr_code,attribute_code,parameter_name,parameter_value,\
datetime_script
1,1001.0,2,1,501,symptom,no link,2023-08-20 10:30:00
2,1001,2,1,502,cause,"solder, ""cold""",2023-08-20 11:00:00
3,1001,3,2,501,symptom,ok,2023-08-20 12:30:00
4,1001,3,2,502,cause,ok,2023-08-20 13:00:01
5,1001,3,2,503,note,,
6,1001,6,1,501,symptom,ok,2023-08-23 09:00:00
''',
    "RMA_dim.csv": """\
id,rma_number,FA_location,Serial_detail_id,created_from
1,3000010001,FBN,11,RMA
2,3000010002,FPT,12,
3,3000010003,FBN,13,RMA
4,3000010004,OTH,14,RMA
5,3000010005,FBN,15,NONRMA
6,,FBN,16,RMA
7,3000010007,FBN,17,RMA
8,3000010008,FBN,18,RMA
9,3000010009,FBN,19,RMA
10,3000010010,FBN,20,RMA
""",
    "serialship.csv": """\
id,serial_number
11,1001.0
12,1002
13,1003
14,1004
15,1005
16,1006
17,1007
18,1008
20,1010
""",
    "rma_operations.csv": """\
id,process_status,date,RMA_dim_id
1,Created,2023-08-01,1
2,Receipt,2023-08-05,1
3,Shipped,2023-08-22,2
4,Shipped,2023-08-23,2
5,Receipt,2023-08-10,3
6,Shipped,,7
7,Receipt,2023-08-23,9
""",
    "repair_status.csv": """\
id,status,date,time,RMA_dim_id
1,Debug,2023-08-20,09:00:00,1
2,Repair Close,2023-08-20,,1
3,Debug,2023-08-21,10:00:00,2
4,Repair Close,2023-08-21,10:00:00,2
5,Debug,2023-08-22,,3
6,Repair Close,2023-08-22,,6
7,Repair Close,,,7
8,Debug,2023-08-23,,7
9,Debug,2023-08-20,,8
10,,2023-08-21,,8
11,Debug,2023-08-23,,9
""",
}


def write_exports(output_dir: Path, *replacements: tuple[str, str]) -> str:
    """Write the exports to a new directory, applying each (old, new) text replacement."""
    output_dir.mkdir()
    for name, text in EXPORTS.items():
        for old, new in replacements:
            text = text.replace(old, new)
        (output_dir / name).write_text(text, encoding="utf-8")
    return str(output_dir)
